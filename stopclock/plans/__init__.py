"""DataFrame transformations for bus network analytics. They do not read or write named files."""
