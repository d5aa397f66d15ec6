import sys

from remitlake.cli import main

sys.exit(main())
