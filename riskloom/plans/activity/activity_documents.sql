SELECT *, if(json_valid(properties), properties, 'null') AS doc FROM activity_logs
