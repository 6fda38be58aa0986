"""Models trained on historical data. Predictive models are saved to a warehouse and loaded from it for scoring."""
