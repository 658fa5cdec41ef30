"""Registry of all queries by name, used by the CLI."""

import inspect

from stopclock.queries import (
    models,
    preparation,
    punctuality,
    quality,
    schedule,
    tables,
)

QUERIES = {
    name: function
    for module in (tables, quality, schedule, punctuality, preparation, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
