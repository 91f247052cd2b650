import sys

from picsift.cli import main

sys.exit(main())
