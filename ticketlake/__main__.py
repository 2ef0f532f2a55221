"""Entry point for ``python -m ticketlake``."""

import sys

from ticketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
