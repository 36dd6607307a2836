from eventlens.jobs import main

main()
