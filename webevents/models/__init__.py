"""Models of visitor behaviour. Predictive models train only on events before a cutoff and are scored after it."""
