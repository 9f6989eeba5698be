"""Entry point for ``python -m claimlake``."""

from claimlake.cli import main

raise SystemExit(main())
