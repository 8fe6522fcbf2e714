"""``python -m tallyframe``: see :mod:`tallyframe.cli`."""

import sys

from tallyframe.cli import main

sys.exit(main())
