"""Views of the ledger: instants and trailing windows on a time grid."""
