"""CLI entry point for ``python -m lotledger``."""

import sys

from lotledger.cli import main

sys.exit(main())
