"""Generic, domain-independent DataFrame operators. To handle skew, none of them sends a whole group to one task."""
