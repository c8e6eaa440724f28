"""Table sources and storage for the monitor's output."""
