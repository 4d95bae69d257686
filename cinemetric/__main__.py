"""``python -m cinemetric``: see ``cinemetric.cli``."""

import sys

from cinemetric.cli import main

sys.exit(main())
