"""DataFrame -> DataFrame operators of the ledger build and its reports."""
