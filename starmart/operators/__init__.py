"""Generic relational operators, parameterized by column so they work with any star schema."""
