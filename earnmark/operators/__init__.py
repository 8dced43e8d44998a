"""DataFrame transformations that make up the payout pipeline."""
