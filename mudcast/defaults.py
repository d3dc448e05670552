"""Default job arguments. Each can be passed as a parameter, so any run can be reproduced."""

from datetime import date, datetime, time

# Weather station used for all trails in training, and the exclusive end date of the training data.
MAIN_STATION = "WX0000000"
TRAINING_CUTOFF = date(2023, 3, 17)

# Daily run timestamp, and the time zone used to convert weather service timestamps to dates.
RUN_DATE = date(2023, 4, 30)
RUN_TIME_OF_DAY = time(6, 30)
RUN_TS = datetime.combine(RUN_DATE, RUN_TIME_OF_DAY)
TIME_ZONE = "America/New_York"

# Start date for boards built from the prediction log without a new run.
BOARD_DATE = date(2023, 4, 29)

# Trails excluded from the public heat map, and trails included as columns in the exported board.
HIDDEN_TRAILS = ("Brindlewick Flats",)
EXPORTED_TRAILS = ("Brindlewick Flats", "Quillfern Hollow")

# Model feature columns, in order.
FEATURES = ("prcp", "prcp_3d", "prcp_5d", "tmax_5d")

SEED = 42
