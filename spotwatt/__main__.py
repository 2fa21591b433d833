"""Entry point for ``python -m spotwatt`` and ``spark-submit``."""

import sys

from spotwatt.cli import main

sys.exit(main())
