"""Entry point for ``python -m spotwatt.llm`` and ``spark-submit``."""

import sys

from spotwatt.llm.cli import main

sys.exit(main())
