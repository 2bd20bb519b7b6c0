"""Marketing models. Predictive models are trained only on data from before their cutoff date."""
