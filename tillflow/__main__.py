"""Command line: ``python -m tillflow <command>``; see :mod:`tillflow.cli`."""

from tillflow.cli import main

main()
