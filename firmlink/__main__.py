"""Entry point for `python -m firmlink`."""

import sys

from firmlink.cli import main

sys.exit(main())
