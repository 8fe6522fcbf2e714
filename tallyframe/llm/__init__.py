"""Building blocks for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and one job
taking ``(spark, data_dir)`` that applies it to a whole input table.
"""

from __future__ import annotations

import sys

from tallyframe.session import ship_by_value

# Executors need not have this package installed.
ship_by_value(sys.modules[__name__])
