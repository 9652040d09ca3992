"""DataFrame-to-DataFrame operators: responses, ids, contract, ledger, payloads."""
