"""Payment fraud: velocity features, user and device risk, the fraud marts and their monitoring."""
