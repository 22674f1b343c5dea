"""Models trained on order history. Predictive models use only order lines before a cutoff date."""
