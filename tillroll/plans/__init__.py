"""The retail jobs: revenue, customers, products, reps, identities, quality, validation, cleaning, forecasting."""
