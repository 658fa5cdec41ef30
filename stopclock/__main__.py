"""Entry point for `python -m stopclock` and `spark-submit`."""

import sys

from stopclock.cli import main

sys.exit(main())
