"""Business reports on silver data, stored or validated on the fly. Only CLEAN rows are included unless noted."""
