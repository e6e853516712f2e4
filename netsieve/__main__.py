import sys

from netsieve.cli import main

sys.exit(main())
