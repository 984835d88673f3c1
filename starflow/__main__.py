import sys

from starflow.cli import main

sys.exit(main())
