"""Continuously maintained state: the spend stream, the account-status
transition stream, and the incremental, restartable upkeep of the stored
spend fact."""
