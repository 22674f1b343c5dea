"""Entry point for `python -m pricetide` and spark-submit."""

import sys

from pricetide.cli import main

sys.exit(main())
