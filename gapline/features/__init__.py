"""Feature and target definitions shared by training and scoring."""
