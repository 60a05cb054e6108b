import sys

from cardrisk.cli import main

sys.exit(main())
