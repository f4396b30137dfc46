"""Test data builders and single-machine reference implementations of the jobs. All people and cards are fictional."""
