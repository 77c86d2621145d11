"""Table jobs: full and daily refreshes, monthly recomputes and publishing."""
