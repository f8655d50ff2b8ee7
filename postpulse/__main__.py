"""Run a job: `python -m postpulse --help`, or pass this file to spark-submit."""

from postpulse.cli import main

if __name__ == "__main__":
    main()
