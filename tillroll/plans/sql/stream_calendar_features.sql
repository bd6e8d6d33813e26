SELECT * FROM $calendar_features
