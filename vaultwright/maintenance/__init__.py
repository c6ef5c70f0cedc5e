"""Jobs that repair, compact or re-key a vault. Each commits atomically, so a failure leaves the vault unchanged."""
