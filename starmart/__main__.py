"""Entry point for `python -m starmart` and for `spark-submit`."""

import sys

from starmart.cli import main

sys.exit(main())
