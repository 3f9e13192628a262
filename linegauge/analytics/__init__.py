"""Reports on the plant: defect rates, station pace, vehicle flow and containment."""
