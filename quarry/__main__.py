"""Entry point for ``python -m quarry``."""

from quarry.cli import main

main()
