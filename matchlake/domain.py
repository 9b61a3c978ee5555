"""Domain constants for the game and the source site."""

TEAM_SIZE = 5
SIDES = ("blue", "red")
# Player roles, in the source site's order.
ROLES = ("TOP", "JUNGLE", "MID", "ADC", "SUPPORT")
# Season splits in calendar order, and the label for season totals.
SPLITS = ("Pre-Season", "Winter", "Spring", "Summer")
ALL = "ALL"

WIN = "WIN"
LOSS = "LOSS"
UNUSED_BAN = "No ban"
# Sentinel for missing values in the raw tables, where every column is a string.
MISSING = "None"
