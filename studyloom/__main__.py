"""Entry point for ``python -m studyloom`` and ``spark-submit``."""

import sys

from studyloom.cli import main

sys.exit(main())
