import sys

from reviewscope.cli import main

sys.exit(main())
