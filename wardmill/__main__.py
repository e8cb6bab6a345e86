import sys

from wardmill.cli import main

sys.exit(main())
