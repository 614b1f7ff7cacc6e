"""Entry point for ``python -m longshot`` and ``spark-submit``."""

import signal
import sys

from longshot.cli import main

if __name__ == "__main__":
    # Raise SystemExit on SIGTERM so that cleanup runs and no partially written folder is left.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    main()
