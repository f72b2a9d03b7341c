"""Models trained on the encounter table. Predictive models train only on data before a given cutoff date."""
