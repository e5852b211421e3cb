import sys

from tallystar.cli import main

sys.exit(main())
