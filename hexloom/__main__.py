import sys

from hexloom.cli import main

sys.exit(main())
