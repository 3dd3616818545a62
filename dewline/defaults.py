"""Default configuration values. Operators and jobs accept overrides as arguments."""

from datetime import timedelta

# MQTT topic filter for the collector, and topic prefix for sprinkler commands.
SUBSCRIPTION = "garden/sensor/#"
COMMAND_TOPIC_PREFIX = "arrosage/commande/"

# Sensor types with special handling. Each humidity sensor controls the sprinkler with the same id.
SPRINKLER_TYPE = "humidity"
THERMOMETER_TYPE = "temperature"

# Humidity percentage below which a sprinkler runs, and the range users can select from.
THRESHOLD = 30
MIN_THRESHOLD = 0
MAX_THRESHOLD = 100

# Number of readings in a chart's rolling mean.
ROLLING_WINDOW_SIZE = 5

# Time without readings after which a sensor is considered inactive.
INACTIVITY_TIMEOUT = timedelta(minutes=30)

# Trigger interval for streaming jobs.
REFRESH_INTERVAL = timedelta(seconds=10)

# Maximum map zoom level, and the radius of the circle drawn around each sensor.
MAP_ZOOM = 14
MAP_CIRCLE_RADIUS_M = 100.0
