"""Table plans: silver star builds, gold reports, audits and the warehouse flow."""
