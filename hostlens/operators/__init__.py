"""DataFrame -> DataFrame building blocks for the click and link jobs."""
