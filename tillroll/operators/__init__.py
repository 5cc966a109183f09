"""DataFrame -> DataFrame operators: cleaning, sales, funnel, RFM, clustering,
statistics, audits, ledger and approximate variants."""
