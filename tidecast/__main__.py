"""CLI entry point for ``python -m tidecast`` and ``spark-submit``."""

import sys

from tidecast.cli import main

sys.exit(main())
