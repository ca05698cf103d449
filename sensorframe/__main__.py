"""CLI entry point. Run it with ``python -m sensorframe`` or as the ``spark-submit`` application file."""

import sys

from sensorframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
