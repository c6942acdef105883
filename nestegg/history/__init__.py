"""User, plan and transaction history derived from archived exports and change feeds."""
