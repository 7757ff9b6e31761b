SELECT dimension, metric, value FROM monitored
