import sys

from orderscope.cli import main

sys.exit(main())
