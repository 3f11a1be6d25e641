"""Entry point for ``python -m orderloom`` and ``spark-submit``."""

from orderloom.cli import main

raise SystemExit(main())
