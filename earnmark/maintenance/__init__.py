"""Jobs that reprocess past payouts and stored data: backfills, restatements and merges."""
