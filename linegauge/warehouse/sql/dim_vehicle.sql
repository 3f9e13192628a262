SELECT vin, model, "trim", color FROM vehicles
