"""Entity resolution for people and institutions without pairwise comparisons."""
