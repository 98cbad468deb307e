"""Generic DataFrame operators, independent of the learner and campaign domains."""
