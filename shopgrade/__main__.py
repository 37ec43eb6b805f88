"""Entry point for ``python -m shopgrade``."""

import sys

from shopgrade.cli import main

sys.exit(main())
