"""DataFrame-to-DataFrame operators over auctions, results and predictions."""
