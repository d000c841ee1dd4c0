"""``python -m riskloom <job> <source> [--output path]``."""

import sys

from riskloom.cli import main

sys.exit(main())
