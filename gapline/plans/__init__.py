"""End-to-end batch jobs: load, publish, train and predict."""
